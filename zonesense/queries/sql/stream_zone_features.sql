SELECT * FROM zone_features
