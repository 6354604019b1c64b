SELECT expiry, count(DISTINCT file_path) AS files, count(*) AS lines FROM ${option_chain_archive} GROUP BY ALL
