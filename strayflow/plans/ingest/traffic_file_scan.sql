SELECT line_id, file_name, features[1] AS duration, protocol_type, service, fields[4] AS flag,
    features[2] AS src_bytes, features[3] AS dst_bytes, features[4] AS land, features[5] AS wrong_fragment,
    features[6] AS urgent, features[7] AS hot, features[8] AS num_failed_logins, features[9] AS logged_in,
    features[10] AS num_compromised, features[11] AS root_shell, features[12] AS su_attempted,
    features[13] AS num_root, features[14] AS num_file_creations, features[15] AS num_shells,
    features[16] AS num_access_files, features[17] AS num_outbound_cmds, features[18] AS is_host_login,
    features[19] AS is_guest_login, features[20] AS conn_count, features[21] AS srv_count,
    features[22] AS serror_rate, features[23] AS srv_serror_rate, features[24] AS rerror_rate,
    features[25] AS srv_rerror_rate, features[26] AS same_srv_rate, features[27] AS diff_srv_rate,
    features[28] AS srv_diff_host_rate, features[29] AS dst_host_count, features[30] AS dst_host_srv_count,
    features[31] AS dst_host_same_srv_rate, features[32] AS dst_host_diff_srv_rate,
    features[33] AS dst_host_same_src_port_rate, features[34] AS dst_host_srv_diff_host_rate,
    features[35] AS dst_host_serror_rate, features[36] AS dst_host_srv_serror_rate,
    features[37] AS dst_host_rerror_rate, features[38] AS dst_host_srv_rerror_rate, label
FROM captured
