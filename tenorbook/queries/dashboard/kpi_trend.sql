SELECT process_dt, deposits_bn, loans_bn, net_spread FROM (${dashboard_overview})
