SELECT line_id, delivery_no, features FROM vectors
