WITH flags AS (
  SELECT business_id, name, list_filter([
    CASE WHEN struct_extract(attributes, 'Good For Dancing') THEN 'good for dancing' END,
    CASE WHEN struct_extract(struct_extract(attributes, 'Parking'), 'garage') THEN 'parking' END,
    CASE WHEN struct_extract(struct_extract(attributes, 'Good For'), 'dinner') THEN 'dinner' END,
    CASE WHEN struct_extract(struct_extract(attributes, 'Good For'), 'lunch') THEN 'lunch' END,
    CASE WHEN struct_extract(struct_extract(attributes, 'Good For'), 'breakfast') THEN 'breakfast' END,
    CASE WHEN struct_extract(struct_extract(attributes, 'Good For'), 'brunch') THEN 'brunch' END,
    CASE WHEN struct_extract(attributes, 'Outdoor Seating') THEN 'outdoor seating' END,
    CASE WHEN struct_extract(attributes, 'Has TV') THEN 'has tv' END], lambda x: x IS NOT NULL) AS flags
  FROM businesses
)
SELECT business_id, name, flags, CAST(len(flags) AS INTEGER) AS n_flags FROM flags
