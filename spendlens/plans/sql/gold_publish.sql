WITH silver AS ${landed_silver}
FROM ${report_control_totals}
