-- The raw export read back, with the -1 sentinel as null.
SELECT post_id, topic, tweet, CASE WHEN i1 = -1 THEN NULL ELSE i1 END AS i1, CASE WHEN i2 = -1 THEN NULL ELSE i2 END AS i2, CASE WHEN i3 = -1 THEN NULL ELSE i3 END AS i3, CASE WHEN i4 = -1 THEN NULL ELSE i4 END AS i4, CASE WHEN i5 = -1 THEN NULL ELSE i5 END AS i5, CASE WHEN i6 = -1 THEN NULL ELSE i6 END AS i6, CASE WHEN i7 = -1 THEN NULL ELSE i7 END AS i7, CASE WHEN i8 = -1 THEN NULL ELSE i8 END AS i8, CASE WHEN i9 = -1 THEN NULL ELSE i9 END AS i9, CASE WHEN i10 = -1 THEN NULL ELSE i10 END AS i10, CASE WHEN i11 = -1 THEN NULL ELSE i11 END AS i11, CASE WHEN i12 = -1 THEN NULL ELSE i12 END AS i12, CASE WHEN r1 = -1 THEN NULL ELSE r1 END AS r1, CASE WHEN r2 = -1 THEN NULL ELSE r2 END AS r2, CASE WHEN r3 = -1 THEN NULL ELSE r3 END AS r3, CASE WHEN r4 = -1 THEN NULL ELSE r4 END AS r4, CASE WHEN r5 = -1 THEN NULL ELSE r5 END AS r5, CASE WHEN r1_1_1 = -1 THEN NULL ELSE r1_1_1 END AS r1_1_1, CASE WHEN r2_1_2 = -1 THEN NULL ELSE r2_1_2 END AS r2_1_2, CASE WHEN r3_2_1 = -1 THEN NULL ELSE r3_2_1 END AS r3_2_1, CASE WHEN r4_2_2 = -1 THEN NULL ELSE r4_2_2 END AS r4_2_2, CASE WHEN r5_3_1 = -1 THEN NULL ELSE r5_3_1 END AS r5_3_1, CASE WHEN r6_3_2 = -1 THEN NULL ELSE r6_3_2 END AS r6_3_2, CASE WHEN r7_3_3 = -1 THEN NULL ELSE r7_3_3 END AS r7_3_3, CASE WHEN r8_4_1 = -1 THEN NULL ELSE r8_4_1 END AS r8_4_1, CASE WHEN r9_4_2 = -1 THEN NULL ELSE r9_4_2 END AS r9_4_2, CASE WHEN r10_5_1 = -1 THEN NULL ELSE r10_5_1 END AS r10_5_1, CASE WHEN r11_5_2 = -1 THEN NULL ELSE r11_5_2 END AS r11_5_2, CASE WHEN r12_5_3 = -1 THEN NULL ELSE r12_5_3 END AS r12_5_3 FROM annotations
