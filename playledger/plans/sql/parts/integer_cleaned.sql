-- uses: integer_readings
SELECT * FROM integer_readings WHERE COLUMNS(*) IS NOT NULL
