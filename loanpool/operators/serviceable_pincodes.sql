-- Distinct trimmed serviceable postcodes.
SELECT DISTINCT trim(pincode) AS pincode FROM serviceable_pins
WHERE pincode IS NOT NULL AND trim(pincode) <> ''
