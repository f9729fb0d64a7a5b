WITH
{{records}}
SELECT label AS subsystem_name, subsystem_id, count(*) AS issue_count,
    label <> 'No Subsystem' AS enters_folds,
    subsystem_id <> 'No Subsystem' AS passes_id_filter,
    is_labelled,
    is_labelled AND subsystem_id IN (SELECT label FROM stored WHERE is_labelled) AS can_be_correct
FROM stored
GROUP BY label, subsystem_id, is_labelled
