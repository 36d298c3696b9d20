-- uses: document_records as feed_records, merged_post_overview
SELECT * FROM merged_post_overview
