-- score_panel, unchanged after a round trip through storage.
SELECT * FROM score_panel
