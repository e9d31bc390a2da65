-- Codes cast from text back to SMALLINT equal the stored table.
SELECT post_id, topic, tweet, i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, r1, r2, r3, r4, r5, r1_1_1, r2_1_2, r3_2_1, r4_2_2, r5_3_1, r6_3_2, r7_3_3, r8_4_1, r9_4_2, r10_5_1, r11_5_2, r12_5_3 FROM annotations
