-- Codes replaced by words under readable names; unknown codes are null.
SELECT post_id,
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
  CASE r12_5_3 WHEN 0 THEN 'unrelated' WHEN 1 THEN 'related' END AS relevance_personal_right
FROM annotations
