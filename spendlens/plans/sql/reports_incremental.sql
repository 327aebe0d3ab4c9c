WITH silver AS ${merged_silver}
FROM ${report_control_totals}
