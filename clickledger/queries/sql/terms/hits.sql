-- The log is the loaded hit table.
log AS (SELECT * FROM hits)
