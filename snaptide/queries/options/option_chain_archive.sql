SELECT file_path, line_no, symbol, expiry, download_date, header, line
FROM ${_chain_lines}
WHERE isodow(local_time) <= 5 AND hour(local_time) BETWEEN 9 AND 16
  AND dayname(expiry) = 'Thursday' AND expiry - download_date BETWEEN 0 AND 20
