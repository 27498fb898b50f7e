SELECT * EXCLUDE (delivered_on, has_adj_close) FROM panel_bars
