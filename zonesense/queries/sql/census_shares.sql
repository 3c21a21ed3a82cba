SELECT gnd_id,
       COLUMNS('edu_(?:none|primary|secondary|degree)') / nullif(edu_total, 0),
       COLUMNS('emp_(?:employed|unemployed|inactive)') / nullif(emp_total, 0),
       COLUMNS('coo_(?:firewood|kerosene|gas|electricity)') / nullif(coo_total - coo_other, 0),
       COLUMNS('flo_(?:cement|tile|mud)') / nullif(flo_total - flo_other, 0),
       COLUMNS('lig_(?:grid|kerosene|solar)') / nullif(lig_total - lig_other, 0),
       COLUMNS('roo_(?:tile|sheet|concrete|thatch)') / nullif(roo_total - roo_other, 0),
       COLUMNS('ten_(?:owned|rented|rent_free)') / nullif(ten_total - ten_other, 0),
       COLUMNS('wal_(?:brick|block|mud|plank)') / nullif(wal_total - wal_other, 0),
       COLUMNS('wat_(?:piped|well|stream)') / nullif(wat_total - wat_other, 0)
FROM census_features
