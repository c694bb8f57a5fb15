WITH weeks AS (
    SELECT shopping_id, user_id, date_trunc('week', event_date)::DATE AS monday,
        min(monday) OVER (PARTITION BY shopping_id, user_id) AS cohort_week
    FROM {{timed_activity}}
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
),
cohorts AS (SELECT shopping_id, cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
SELECT shopping_id, cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (shopping_id, cohort_week)
GROUP BY shopping_id, cohort_week, monday, cohort_users
