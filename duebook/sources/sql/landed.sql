-- Every landed document.
SELECT * FROM documents WHERE origin = 'landing'
