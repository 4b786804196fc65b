"""Connection record schema: 41 comma-separated fields in KDD Cup 1999 order, plus an optional label."""

FIELDS = (
    "duration",
    "protocol_type",
    "service",
    "flag",
    "src_bytes",
    "dst_bytes",
    "land",
    "wrong_fragment",
    "urgent",
    "hot",
    "num_failed_logins",
    "logged_in",
    "num_compromised",
    "root_shell",
    "su_attempted",
    "num_root",
    "num_file_creations",
    "num_shells",
    "num_access_files",
    "num_outbound_cmds",
    "is_host_login",
    "is_guest_login",
    "conn_count",
    "srv_count",
    "serror_rate",
    "srv_serror_rate",
    "rerror_rate",
    "srv_rerror_rate",
    "same_srv_rate",
    "diff_srv_rate",
    "srv_diff_host_rate",
    "dst_host_count",
    "dst_host_srv_count",
    "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate",
    "dst_host_srv_serror_rate",
    "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
)
LABEL = "label"
LABELLED_FIELDS = (*FIELDS, LABEL)

TEXT_FIELDS = ("protocol_type", "service", "flag")
BINARY_FIELDS = ("land", "logged_in", "is_host_login", "is_guest_login")
RATE_FIELDS = tuple(name for name in FIELDS if name.endswith("_rate"))
FEATURES = tuple(name for name in FIELDS if name not in TEXT_FIELDS)
COUNT_FIELDS = tuple(
    name for name in FEATURES if name not in BINARY_FIELDS + RATE_FIELDS
)
DIMENSIONS = len(FEATURES)

# The two fields that identify a record's channel.
ROUTING_FIELDS = ("protocol_type", "service")

# The label for benign traffic. Any other label is an attack type.
NORMAL_LABEL = "normal."

# Characters trimmed from both ends of a line before parsing.
PADDING = " \t\r\n"

# An ASCII decimal number, optionally padded with spaces. The pattern behaves the same in Java and RE2.
NUMBER_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
