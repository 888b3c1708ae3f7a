SELECT dr_no, date_rptd, date_occ, CAST(date_occ - date_rptd AS INTEGER) AS days_before
FROM incidents WHERE date_rptd < date_occ
