-- Claims dated 2026-03-01 through 2026-03-31, whole days.
SELECT * FROM claims WHERE CAST(timestamp AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
