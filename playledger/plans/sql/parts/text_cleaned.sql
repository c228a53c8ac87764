-- uses: text_readings
SELECT * FROM text_readings WHERE COLUMNS(*) IS NOT NULL
