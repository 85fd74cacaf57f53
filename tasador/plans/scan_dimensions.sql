SELECT 'make' AS dimension, make_id AS id, name, NULL::BIGINT AS make_id FROM make
UNION ALL SELECT 'model', model_id, name, make_id FROM model
UNION ALL SELECT 'km_class', km_class_id, name, NULL FROM km_class
UNION ALL SELECT 'hp_class', hp_class_id, name, NULL FROM hp_class
UNION ALL SELECT 'transmission_type', transmission_type_id, name, NULL FROM transmission_type
UNION ALL SELECT 'fuel_type', fuel_type_id, name, NULL FROM fuel_type
