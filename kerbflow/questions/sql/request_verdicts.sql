SELECT DISTINCT request_id, asked_at, sql, if(sql = '', 'declined', reason) AS outcome
FROM read_replies JOIN screened_texts USING (sql)
