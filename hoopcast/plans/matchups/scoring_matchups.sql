-- Valid requests with their 111 inputs.
-- uses: pairs=parse_requests, described_pairs
SELECT * EXCLUDE (is_valid) FROM described_pairs WHERE is_valid
