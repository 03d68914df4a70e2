-- $1 / $2 rounded half away from zero to nine decimals and then to $3, in integer arithmetic.
round((sign($1) * sign($2)
       * ((2000000000 * abs(@billionths{$1}) + abs(@billionths{$2})) // (2 * abs(@billionths{$2})))
      )::DECIMAL(38, 0) * 0.000000001, $3)::DECIMAL(38, 9)
