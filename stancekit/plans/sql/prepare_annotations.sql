-- Decoded annotations with one consensus lean per row.
WITH coded AS (
  SELECT *,
    ((CASE WHEN i1 IS NOT NULL AND i1 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i2 IS NOT NULL AND i2 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i3 IS NOT NULL AND i3 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i4 IS NOT NULL AND i4 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i5 IS NOT NULL AND i5 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i6 IS NOT NULL AND i6 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i7 IS NOT NULL AND i7 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i8 IS NOT NULL AND i8 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i9 IS NOT NULL AND i9 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i10 IS NOT NULL AND i10 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i11 IS NOT NULL AND i11 <> -1 THEN 1 ELSE 0 END)
      + (CASE WHEN i12 IS NOT NULL AND i12 <> -1 THEN 1 ELSE 0 END)) AS n_facets,
    ((CASE WHEN i1 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i2 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i3 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i4 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i5 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i6 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i7 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i8 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i9 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i10 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i11 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN i12 = 0 THEN 1 ELSE 0 END)) AS n_left,
    ((CASE WHEN i1 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i2 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i3 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i4 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i5 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i6 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i7 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i8 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i9 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i10 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i11 = 1 THEN 1 ELSE 0 END)
      + (CASE WHEN i12 = 1 THEN 1 ELSE 0 END)) AS n_center,
    ((CASE WHEN i1 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i2 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i3 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i4 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i5 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i6 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i7 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i8 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i9 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i10 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i11 = 2 THEN 1 ELSE 0 END)
      + (CASE WHEN i12 = 2 THEN 1 ELSE 0 END)) AS n_right
  FROM annotations
)
SELECT post_id, topic, tweet,
  CASE i1 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_political_regime,
  CASE i2 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_state_structure,
  CASE i3 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_economic_orientation,
  CASE i4 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_economic_equality,
  CASE i5 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_ethical_pursuit,
  CASE i6 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_church_state,
  CASE i7 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_cultural_value,
  CASE i8 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_diplomatic_strategy,
  CASE i9 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_military_force,
  CASE i10 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_social_development,
  CASE i11 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_justice_orientation,
  CASE i12 WHEN 0 THEN 'left' WHEN 1 THEN 'center' WHEN 2 THEN 'right' END AS ideology_personal_right,
  CASE r1 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_politics,
  CASE r2 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_economy,
  CASE r3 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_culture,
  CASE r4 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_diplomacy,
  CASE r5 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_society,
  CASE r1_1_1 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_political_regime,
  CASE r2_1_2 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_state_structure,
  CASE r3_2_1 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_economic_orientation,
  CASE r4_2_2 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_economic_equality,
  CASE r5_3_1 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_ethical_pursuit,
  CASE r6_3_2 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_church_state,
  CASE r7_3_3 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_cultural_value,
  CASE r8_4_1 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_diplomatic_strategy,
  CASE r9_4_2 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_military_force,
  CASE r10_5_1 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_social_development,
  CASE r11_5_2 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_justice_orientation,
  CASE r12_5_3 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_personal_right,
  CASE WHEN n_facets = 0 THEN 'MIXED'
       WHEN n_left = n_facets THEN 'LEFT'
       WHEN n_center = n_facets THEN 'CENTER'
       WHEN n_right = n_facets THEN 'RIGHT'
       ELSE 'MIXED' END AS partisan_lean
FROM coded
