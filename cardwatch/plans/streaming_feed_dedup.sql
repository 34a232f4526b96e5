-- One row per feed line.
SELECT DISTINCT ON (batch, line_no) * FROM txn_feed ORDER BY batch, line_no
