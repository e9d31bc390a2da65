-- Records of the export: every notes row.
SELECT count(*) AS records FROM notes
