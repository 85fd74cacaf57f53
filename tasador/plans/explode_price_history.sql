SELECT ad.ad_id, ad.make_id, ad.model_id, ad.year_manufactured, ad.km_class_id, ad.hp_class_id,
       ad.transmission_type_id, ad.fuel_type_id,
       CAST(ad.tracked_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS tracked_at, pt.u.d AS day, pt.u.p AS price
FROM ad_tracker_history ad, unnest(ad.price_history) AS pt(u)
