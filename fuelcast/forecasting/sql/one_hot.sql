-- uses: encode_features
SELECT effective_date, country_code, fuel_type, brand, geohash, slot
FROM encode_features UNPIVOT (slot FOR feature IN (country_slot, fuel_slot, brand_slot, geohash_slot))
