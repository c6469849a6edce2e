-- Every stream row unchanged.
SELECT seq, stream_id, batch_time, sent_at, line FROM stream_lines
