-- Each change of the feed once.
SELECT DISTINCT * FROM documents WHERE origin = 'feed'
