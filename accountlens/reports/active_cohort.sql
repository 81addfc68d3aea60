-- The active accounts worldwide.
-- uses: cohort_members
SELECT * EXCLUDE (in_territory) FROM cohort_members WHERE status = 'active'
