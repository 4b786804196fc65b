SELECT record_id, protocol_type, service, features FROM history
