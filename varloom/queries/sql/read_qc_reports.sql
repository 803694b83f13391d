-- uses: qc_report_rows
SELECT * EXCLUDE (modified_at, row_no) FROM qc_report_rows
