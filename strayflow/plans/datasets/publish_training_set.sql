SELECT features FROM history
