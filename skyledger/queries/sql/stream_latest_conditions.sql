FROM {{ latest_conditions }}
