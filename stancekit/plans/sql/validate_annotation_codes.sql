-- Code cells outside their column's code set, one row per cell.
SELECT post_id, 'i1' AS code_column, i1 AS code FROM annotations WHERE i1 IS NOT NULL AND i1 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i2' AS code_column, i2 AS code FROM annotations WHERE i2 IS NOT NULL AND i2 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i3' AS code_column, i3 AS code FROM annotations WHERE i3 IS NOT NULL AND i3 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i4' AS code_column, i4 AS code FROM annotations WHERE i4 IS NOT NULL AND i4 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i5' AS code_column, i5 AS code FROM annotations WHERE i5 IS NOT NULL AND i5 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i6' AS code_column, i6 AS code FROM annotations WHERE i6 IS NOT NULL AND i6 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i7' AS code_column, i7 AS code FROM annotations WHERE i7 IS NOT NULL AND i7 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i8' AS code_column, i8 AS code FROM annotations WHERE i8 IS NOT NULL AND i8 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i9' AS code_column, i9 AS code FROM annotations WHERE i9 IS NOT NULL AND i9 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i10' AS code_column, i10 AS code FROM annotations WHERE i10 IS NOT NULL AND i10 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i11' AS code_column, i11 AS code FROM annotations WHERE i11 IS NOT NULL AND i11 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'i12' AS code_column, i12 AS code FROM annotations WHERE i12 IS NOT NULL AND i12 NOT IN (-1, 0, 1, 2)
UNION ALL
SELECT post_id, 'r1' AS code_column, r1 AS code FROM annotations WHERE r1 IS NOT NULL AND r1 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r2' AS code_column, r2 AS code FROM annotations WHERE r2 IS NOT NULL AND r2 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r3' AS code_column, r3 AS code FROM annotations WHERE r3 IS NOT NULL AND r3 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r4' AS code_column, r4 AS code FROM annotations WHERE r4 IS NOT NULL AND r4 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r5' AS code_column, r5 AS code FROM annotations WHERE r5 IS NOT NULL AND r5 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r1_1_1' AS code_column, r1_1_1 AS code FROM annotations WHERE r1_1_1 IS NOT NULL AND r1_1_1 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r2_1_2' AS code_column, r2_1_2 AS code FROM annotations WHERE r2_1_2 IS NOT NULL AND r2_1_2 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r3_2_1' AS code_column, r3_2_1 AS code FROM annotations WHERE r3_2_1 IS NOT NULL AND r3_2_1 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r4_2_2' AS code_column, r4_2_2 AS code FROM annotations WHERE r4_2_2 IS NOT NULL AND r4_2_2 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r5_3_1' AS code_column, r5_3_1 AS code FROM annotations WHERE r5_3_1 IS NOT NULL AND r5_3_1 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r6_3_2' AS code_column, r6_3_2 AS code FROM annotations WHERE r6_3_2 IS NOT NULL AND r6_3_2 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r7_3_3' AS code_column, r7_3_3 AS code FROM annotations WHERE r7_3_3 IS NOT NULL AND r7_3_3 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r8_4_1' AS code_column, r8_4_1 AS code FROM annotations WHERE r8_4_1 IS NOT NULL AND r8_4_1 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r9_4_2' AS code_column, r9_4_2 AS code FROM annotations WHERE r9_4_2 IS NOT NULL AND r9_4_2 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r10_5_1' AS code_column, r10_5_1 AS code FROM annotations WHERE r10_5_1 IS NOT NULL AND r10_5_1 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r11_5_2' AS code_column, r11_5_2 AS code FROM annotations WHERE r11_5_2 IS NOT NULL AND r11_5_2 NOT IN (-1, 0, 1)
UNION ALL
SELECT post_id, 'r12_5_3' AS code_column, r12_5_3 AS code FROM annotations WHERE r12_5_3 IS NOT NULL AND r12_5_3 NOT IN (-1, 0, 1)
