-- The rank-sum form of the area under the ROC curve.
(avg(midrank) FILTER (won) - (count(*) FILTER (won) + 1) / 2) / nullif(count(*) FILTER (NOT won), 0) AS roc_auc
