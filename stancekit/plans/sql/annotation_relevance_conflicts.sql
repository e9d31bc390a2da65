-- Facets whose relevance contradicts their ideology code.
SELECT post_id, 'ideology_political_regime' AS facet, i1 AS ideology_code, r1_1_1 AS relevance_code FROM annotations WHERE (i1 IN (0, 1, 2) AND r1_1_1 = 0) OR (i1 = -1 AND r1_1_1 = 1)
UNION ALL
SELECT post_id, 'ideology_state_structure' AS facet, i2 AS ideology_code, r2_1_2 AS relevance_code FROM annotations WHERE (i2 IN (0, 1, 2) AND r2_1_2 = 0) OR (i2 = -1 AND r2_1_2 = 1)
UNION ALL
SELECT post_id, 'ideology_economic_orientation' AS facet, i3 AS ideology_code, r3_2_1 AS relevance_code FROM annotations WHERE (i3 IN (0, 1, 2) AND r3_2_1 = 0) OR (i3 = -1 AND r3_2_1 = 1)
UNION ALL
SELECT post_id, 'ideology_economic_equality' AS facet, i4 AS ideology_code, r4_2_2 AS relevance_code FROM annotations WHERE (i4 IN (0, 1, 2) AND r4_2_2 = 0) OR (i4 = -1 AND r4_2_2 = 1)
UNION ALL
SELECT post_id, 'ideology_ethical_pursuit' AS facet, i5 AS ideology_code, r5_3_1 AS relevance_code FROM annotations WHERE (i5 IN (0, 1, 2) AND r5_3_1 = 0) OR (i5 = -1 AND r5_3_1 = 1)
UNION ALL
SELECT post_id, 'ideology_church_state' AS facet, i6 AS ideology_code, r6_3_2 AS relevance_code FROM annotations WHERE (i6 IN (0, 1, 2) AND r6_3_2 = 0) OR (i6 = -1 AND r6_3_2 = 1)
UNION ALL
SELECT post_id, 'ideology_cultural_value' AS facet, i7 AS ideology_code, r7_3_3 AS relevance_code FROM annotations WHERE (i7 IN (0, 1, 2) AND r7_3_3 = 0) OR (i7 = -1 AND r7_3_3 = 1)
UNION ALL
SELECT post_id, 'ideology_diplomatic_strategy' AS facet, i8 AS ideology_code, r8_4_1 AS relevance_code FROM annotations WHERE (i8 IN (0, 1, 2) AND r8_4_1 = 0) OR (i8 = -1 AND r8_4_1 = 1)
UNION ALL
SELECT post_id, 'ideology_military_force' AS facet, i9 AS ideology_code, r9_4_2 AS relevance_code FROM annotations WHERE (i9 IN (0, 1, 2) AND r9_4_2 = 0) OR (i9 = -1 AND r9_4_2 = 1)
UNION ALL
SELECT post_id, 'ideology_social_development' AS facet, i10 AS ideology_code, r10_5_1 AS relevance_code FROM annotations WHERE (i10 IN (0, 1, 2) AND r10_5_1 = 0) OR (i10 = -1 AND r10_5_1 = 1)
UNION ALL
SELECT post_id, 'ideology_justice_orientation' AS facet, i11 AS ideology_code, r11_5_2 AS relevance_code FROM annotations WHERE (i11 IN (0, 1, 2) AND r11_5_2 = 0) OR (i11 = -1 AND r11_5_2 = 1)
UNION ALL
SELECT post_id, 'ideology_personal_right' AS facet, i12 AS ideology_code, r12_5_3 AS relevance_code FROM annotations WHERE (i12 IN (0, 1, 2) AND r12_5_3 = 0) OR (i12 = -1 AND r12_5_3 = 1)
