-- The active and the churned accounts of the territory.
-- uses: cohort_members
SELECT * EXCLUDE (in_territory) FROM cohort_members WHERE in_territory
