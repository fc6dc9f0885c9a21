-- Distinct lower-cased stop-word lines, untrimmed, with their line counts.
SELECT lower(line) AS word, count(*) AS lines FROM stopword_lines GROUP BY 1
