-- The zone heatmap, published unchanged.
SELECT * FROM zone_heatmap
