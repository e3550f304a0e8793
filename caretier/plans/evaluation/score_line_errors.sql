-- uses: line_numbers
SELECT line_id, run_name, person_id,
       if(person_id IS NULL, 'no member', 'fewer than three numbers') AS problem, output_line
FROM line_numbers
WHERE regexp_matches(output_line, '[^ \t\n\v\f\r]') AND (person_id IS NULL OR len(numbers) < 3)
