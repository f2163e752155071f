-- uses: quoted_lines
SELECT source_file, row_no, item, supplier, promised, quantity, label FROM quoted_lines
