-- uses: day_actions
SELECT * FROM day_actions WHERE action <> 'kept'
