-- Overview rows of each division's latest poll.
SELECT * FROM ({{standings_overview}}) o WHERE is_most_recent = 1
