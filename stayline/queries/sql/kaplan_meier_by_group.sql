-- uses: survival_curves
SELECT * FROM survival_curves WHERE segment NOT IN ('everyone', 'age_band')
