-- Labelled tournament games with their 111 inputs.
-- uses: pairs=matchup_labels, described_pairs
SELECT * EXCLUDE (is_holdout) FROM described_pairs
