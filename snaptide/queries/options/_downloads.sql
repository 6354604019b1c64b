SELECT *, split_part(file_path, '/', 2) AS symbol, split_part(file_path, '/', 3) AS folder,
       try_strptime(folder, '%d-%b-%Y')::DATE AS expiry, timezone('Asia/Kolkata', modified_at) AS local_time,
       local_time::DATE AS download_date,
       file_path LIKE '%.csv' AND strftime(expiry, '%d-%b-%Y') = folder AS is_chain
FROM option_files
WHERE file_path SIMILAR TO 'chains/[^/]+/[^/]+/[^/]+'
