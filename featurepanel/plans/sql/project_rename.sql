-- score_panel's key with renamed features.
SELECT id, feat_0 AS f_0, feat_1 AS f_1 FROM score_panel
