-- uses: post_report
SELECT * FROM post_report
