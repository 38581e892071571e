-- uses: consultant_summary
WITH m AS (SELECT AVG(cvs) AS mc, AVG(interviews) AS mi, AVG(offers) AS mo, AVG(collected) AS ml,
                  AVG(cv_to_interview) AS mci, AVG(interview_to_offer) AS mio FROM consultant_summary),
g AS (
    SELECT user_id, list_filter([
        CASE WHEN cvs < 0.5 * mc THEN 'cv_very_low' WHEN cvs < 0.8 * mc THEN 'cv_low' END,
        CASE WHEN cv_to_interview < 0.6 * mci THEN 'cv_to_interview_low' END,
        CASE WHEN interviews > 0 AND interview_to_offer < 0.5 * mio THEN 'interview_to_offer_low' END,
        CASE WHEN offers < 0.5 * mo AND interviews > mi THEN 'conversion_problem' WHEN offers < 0.5 * mo THEN 'offers_low' END,
        CASE WHEN collected < 0.3 * ml AND offers > 0 THEN 'collection_low' END,
        CASE WHEN forecast < 0.5 * collected THEN 'forecast_thin' END], lambda x: x IS NOT NULL) AS gaps
    FROM consultant_summary, m
)
SELECT user_id, gaps, CAST(len(gaps) AS INTEGER) AS gap_count,
       CASE WHEN len(gaps) >= 3 THEN 1 WHEN len(gaps) >= 1 THEN 2 ELSE 3 END AS priority, gaps[1] AS focus
FROM g
