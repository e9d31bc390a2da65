-- Code columns under readable names, values unchanged.
SELECT post_id, topic, tweet,
  i1 AS ideology_political_regime,
  i2 AS ideology_state_structure,
  i3 AS ideology_economic_orientation,
  i4 AS ideology_economic_equality,
  i5 AS ideology_ethical_pursuit,
  i6 AS ideology_church_state,
  i7 AS ideology_cultural_value,
  i8 AS ideology_diplomatic_strategy,
  i9 AS ideology_military_force,
  i10 AS ideology_social_development,
  i11 AS ideology_justice_orientation,
  i12 AS ideology_personal_right,
  r1 AS relevance_politics,
  r2 AS relevance_economy,
  r3 AS relevance_culture,
  r4 AS relevance_diplomacy,
  r5 AS relevance_society,
  r1_1_1 AS relevance_political_regime,
  r2_1_2 AS relevance_state_structure,
  r3_2_1 AS relevance_economic_orientation,
  r4_2_2 AS relevance_economic_equality,
  r5_3_1 AS relevance_ethical_pursuit,
  r6_3_2 AS relevance_church_state,
  r7_3_3 AS relevance_cultural_value,
  r8_4_1 AS relevance_diplomatic_strategy,
  r9_4_2 AS relevance_military_force,
  r10_5_1 AS relevance_social_development,
  r11_5_2 AS relevance_justice_orientation,
  r12_5_3 AS relevance_personal_right
FROM annotations
