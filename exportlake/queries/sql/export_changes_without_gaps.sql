SELECT * EXCLUDE (gapless) FROM net_item_changes WHERE gapless
