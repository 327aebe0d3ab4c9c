WITH silver AS ${backfilled_silver}
FROM ${report_control_totals}
