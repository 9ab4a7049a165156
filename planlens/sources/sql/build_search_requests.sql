SELECT search_id,
       '{"household":{"people":[{"is_pregnant":false,"is_parent":false,"uses_tobacco":false,'
       || '"gender":"Male"}],"has_married_couple":false},"place":'
       || json_object('countyfips', fips, 'state', state, 'zipcode', zipcode)
       || ',"market":"Individual","sort":"premium","order":"asc","year":' || year
       || ',"limit":25,"offset":0}' AS request
FROM slots
