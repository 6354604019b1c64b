SELECT *, count(*) AS copies FROM ${union_append} GROUP BY ALL
