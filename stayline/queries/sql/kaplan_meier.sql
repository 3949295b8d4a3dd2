-- uses: survival_curves
SELECT * EXCLUDE (segment, level) FROM survival_curves WHERE segment = 'everyone'
