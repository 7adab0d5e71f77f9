-- The deaths that count.
-- uses: live_deaths
SELECT * FROM live_deaths
