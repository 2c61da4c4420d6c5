-- uses: period_detail
SELECT * FROM period_detail
