WITH searches AS (
    SELECT search_name, first(max_epochs ORDER BY started_at DESC, max_epochs DESC) AS max_epochs
    FROM trial_files GROUP BY search_name
), brackets AS (
    SELECT *, unnest(range(floor(round(log(3, max_epochs), 12))::INT + 1))::INT AS bracket FROM searches
), schedule AS (
    SELECT search_name, bracket, round_index,
           ceil(ceil(1 + round(log(3, max_epochs), 12)) * pow(3, bracket - round_index) / (bracket + 1))::INT
               AS planned,
           ceil(max_epochs / pow(3, bracket - round_index))::INT AS final_epoch
    FROM (SELECT *, unnest(range(bracket + 1))::INT AS round_index FROM brackets)
), counted AS (
    SELECT schedule.*, count(*) FILTER (status = 'COMPLETED') AS completed,
           count(*) FILTER (status = 'RUNNING') AS running,
           count(*) FILTER (status = 'FAILED') AS failed
    FROM schedule LEFT JOIN $trial_store_load USING (search_name, bracket, round_index) GROUP BY ALL
)
SELECT *, greatest(planned - completed - failed, 0) AS remaining FROM counted
