-- uses: cost_lines_typed
SELECT source_file, row_no, imported_at, booked_on, cost_type, category, consultant, position_ref, client_name, amount
FROM cost_lines_typed
