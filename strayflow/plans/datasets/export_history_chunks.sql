SELECT record_id, concat_ws(
    ',', duration, protocol_type, service, flag, src_bytes, dst_bytes, land, wrong_fragment, urgent, hot,
    num_failed_logins, logged_in, num_compromised, root_shell, su_attempted, num_root, num_file_creations,
    num_shells, num_access_files, num_outbound_cmds, is_host_login, is_guest_login, conn_count, srv_count,
    rates[1], rates[2], rates[3], rates[4], rates[5], rates[6], rates[7], dst_host_count, dst_host_srv_count,
    rates[8], rates[9], rates[10], rates[11], rates[12], rates[13], rates[14], rates[15], label
) AS line
FROM (
    SELECT *, [rate::VARCHAR::DECIMAL(38, 2)::VARCHAR FOR rate IN features[22:28] || features[31:38]] AS rates
    FROM history
)
WHERE len([text FOR text IN [protocol_type, service, flag, coalesce(label, '-')]
    IF regexp_full_match(text, '[^,\r\n]+')]) = 4
