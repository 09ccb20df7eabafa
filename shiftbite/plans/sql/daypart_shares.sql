SELECT subject_id, dinner_share, late_night_share
FROM behavior_analysis
