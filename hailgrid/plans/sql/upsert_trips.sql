SELECT * EXCLUDE (year, month, hour) FROM amended_history
