SELECT date, replaced, count(*) AS row_count, count(*) FILTER (is_non_performing) AS flagged_rows,
       round(sum(exact_spend), 2)::DOUBLE AS spend
FROM ${backfilled_silver}
GROUP BY date, replaced
